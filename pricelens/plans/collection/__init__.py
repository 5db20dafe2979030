"""Jobs that process stored pages: listings, offers, own prices and SKU searches."""

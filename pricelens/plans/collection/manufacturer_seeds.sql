SELECT DISTINCT manufacturer, 'https://compare.example/search/' || manufacturer || '.html?' AS url
FROM manufacturers

-- uses: lookup_sku
SELECT title, generate_subscripts(hits, 1)::INTEGER AS hit_pos, unnest(hits) AS hit FROM lookup_sku

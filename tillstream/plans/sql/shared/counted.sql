-- The messages that count towards the totals.
SELECT * FROM decoded WHERE day IS NOT NULL AND length(product_category) <= 255

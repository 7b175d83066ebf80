-- uses: sold_lines
SELECT DISTINCT order_id, category FROM sold_lines

WITH @live_sales
SELECT tran_uid, property_id, district, sale_year, ptype, price, count(*) OVER w AS peer_count,
    median(price) OVER w AS peer_median, if(price > peer_median, 'high', 'low') AS direction
FROM live_sales WINDOW w AS (PARTITION BY district, sale_year, ptype)
QUALIFY peer_count >= 5 AND (price > 5 * peer_median OR 5 * price::DOUBLE < peer_median)

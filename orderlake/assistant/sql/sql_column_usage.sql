-- How many accepted statements hold each offered column as a whole word.
WITH accepted AS ${accepted_statements}, words AS (
    SELECT DISTINCT reply_id, unnest(regexp_extract_all(lowered, '\w+')) AS column_name FROM accepted
), offered AS (
    SELECT unnest(['order_date', 'city', 'country', 'vehicle_brand', 'vehicle_model', 'transport_mode', 'shipment_date',
        'delay_days', 'rating', 'delivery_duration_days', 'is_late_delivery']) AS column_name
)
SELECT column_name, count(reply_id) AS replies,
    count(reply_id) / (SELECT nullif(count(*), 0) FROM accepted) * 100 AS share_pct
FROM offered LEFT JOIN words USING (column_name)
GROUP BY column_name

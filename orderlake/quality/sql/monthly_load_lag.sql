-- Days from shipment to storage, per month of shipment.
WITH lags AS (
    SELECT date_trunc('month', shipment_date)::DATE AS shipment_month,
        (timezone('UTC', record_created_at)::DATE - shipment_date)::INTEGER AS days
    FROM car_orders
)
SELECT shipment_month, count(*) AS total_orders,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS p50_lag_days,
    list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_lag_days,
    max(days) AS max_lag_days,
    100 * avg((days > 30)::INTEGER) AS straggler_pct
FROM lags
GROUP BY shipment_month

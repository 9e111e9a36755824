-- Gaps, distinct values and range of each offered column.
WITH offered AS (
    SELECT order_date, city, country, vehicle_brand, vehicle_model, transport_mode, shipment_date, delay_days,
        rating, delivery_duration_days, is_late_delivery
    FROM car_orders
), profiles AS (
    SELECT {
        null_count: count(*) - count(COLUMNS(*)),
        empty_count: count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END),
        distinct_count: count(DISTINCT nullif(COLUMNS(*)::VARCHAR, '')),
        min_value: min(CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END)::VARCHAR,
        max_value: max(CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END)::VARCHAR
    }
    FROM offered
)
SELECT column_name, unnest(profile) FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)

-- Per month and field: how many messages have no match, or one that cannot be read.
WITH readings AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(sent_at)))::DATE AS sent_month, unnest([
        {field: 'order_date', found: order_date_text, is_null: order_date IS NULL},
        {field: 'city', found: city, is_null: false},
        {field: 'country', found: country, is_null: false},
        {field: 'vehicle_color', found: vehicle_color, is_null: false},
        {field: 'vehicle_brand', found: vehicle_brand, is_null: false},
        {field: 'vehicle_model', found: vehicle_model, is_null: false},
        {field: 'transport_mode', found: transport_mode, is_null: false},
        {field: 'shipment_date', found: shipment_date_text, is_null: shipment_date IS NULL},
        {field: 'delay_days', found: delay_days_text, is_null: delay_days IS NULL},
        {field: 'rating', found: rating_text, is_null: rating IS NULL},
        {field: 'max_rating', found: max_rating_text, is_null: max_rating IS NULL}
    ], recursive := true)
    FROM ${note_fields}
)
SELECT sent_month, field, count(*) AS notes, count(*) FILTER (found = '') AS unmatched,
    count(*) FILTER (found <> '' AND is_null) AS invalid, (notes - unmatched - invalid) / notes * 100 AS coverage_pct
FROM readings
GROUP BY sent_month, field

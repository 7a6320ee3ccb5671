-- The well-formed order records, with their origin.
-- uses: delivered_records
WITH texts AS (
    SELECT
        *,
        fields[list_position(header, 'order_id')] AS order_id,
        fields[list_position(header, 'user_id')] AS user_id,
        fields[list_position(header, 'eval_set')] AS eval_set,
        fields[list_position(header, 'order_number')] AS order_number,
        fields[list_position(header, 'order_dow')] AS order_dow,
        fields[list_position(header, 'order_hour_of_day')] AS order_hour_of_day,
        fields[list_position(header, 'days_since_prior_order')] AS days_since_prior_order
    FROM delivered_records
    WHERE file_kind = 'orders'
)
SELECT
    exported_at,
    file_id,
    line_no,
    try_cast(t.order_id AS BIGINT) AS order_id,
    try_cast(t.user_id AS BIGINT) AS user_id,
    nullif(t.eval_set, '') AS eval_set,
    try_cast(t.order_number AS INT) AS order_number,
    try_cast(t.order_dow AS INT) AS order_dow,
    try_cast(t.order_hour_of_day AS INT) AS order_hour_of_day,
    try_cast(t.days_since_prior_order AS DOUBLE) AS days_since_prior_order
FROM texts t
WHERE regexp_full_match(t.order_id, '[0-9]+')
    AND try_cast(t.order_id AS BIGINT) IS NOT NULL
    AND regexp_full_match(t.user_id, '[0-9]+')
    AND try_cast(t.user_id AS BIGINT) IS NOT NULL
    AND t.eval_set != ''
    AND regexp_full_match(t.order_number, '[0-9]+')
    AND try_cast(t.order_number AS INT) IS NOT NULL
    AND regexp_full_match(t.order_dow, '[0-9]+')
    AND try_cast(t.order_dow AS INT) IS NOT NULL
    AND regexp_full_match(t.order_hour_of_day, '[0-9]+')
    AND try_cast(t.order_hour_of_day AS INT) IS NOT NULL
    AND regexp_full_match(t.days_since_prior_order, '([0-9]+(\.[0-9]+)?)?')

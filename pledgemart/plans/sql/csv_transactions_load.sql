-- The accepted lines of the payment file, typed. Amounts may not be padded beyond their digits.
SELECT
    f[1] AS transaction_id,
    f[2] AS pledge_id,
    f[3] AS patron_id,
    f[4] AS creator_id,
    f[5] AS transaction_type,
    f[6] AS transaction_status,
    try_cast(f[7] AS DECIMAL(10, 2)) AS gross_amount_usd,
    try_cast(f[8] AS DECIMAL(10, 2)) AS platform_fee_usd,
    try_cast(f[9] AS DECIMAL(10, 2)) AS processing_fee_usd,
    try_cast(f[10] AS DECIMAL(10, 2)) AS net_amount_usd,
    f[11] AS payment_method,
    f[12] AS failure_reason,
    try_cast(f[13] AS TIMESTAMP) AS transaction_at
FROM ${csv_fields}
WHERE file_name = 'payment_transactions.csv' AND outcome = 'loaded'
    AND len([x FOR x IN f[7:10] IF NOT regexp_full_match(x, '-?\d{1,8}(\.\d\d?)?')]) = 0

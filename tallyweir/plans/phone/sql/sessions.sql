-- The sessions of the usage table.
WITH raw_usage AS (FROM phone_usage) FROM ${typed_usage} WHERE status = 'ok'

-- Each feed message once, with its amount also in exact cents.
SELECT DISTINCT *, try_cast(amt::VARCHAR AS DECIMAL(20, 2)) AS cents FROM txn_feed

-- Staged channels with the newest 'CH9' direct load time, or the default when there is none.
WITH channels AS (
    SELECT * FROM channel_snapshots
    QUALIFY row_number() OVER (PARTITION BY channel_id
                               ORDER BY loaded_timestamp DESC NULLS LAST, channel_name DESC NULLS LAST) = 1
), q AS (SELECT loaded_timestamp FROM txn_snapshots WHERE channel_id = 'CH9' ORDER BY loaded_timestamp DESC LIMIT 1)
SELECT channel_id, channel_name, loaded_timestamp,
       CASE WHEN (SELECT count(*) FROM q) = 0 THEN TIMESTAMP '2023-01-01 00:00:00'
            ELSE (SELECT loaded_timestamp FROM q) END AS last_direct_load
FROM channels

-- Latest landed version of each channel.
SELECT * FROM channel_snapshots
QUALIFY row_number() OVER (PARTITION BY channel_id
                           ORDER BY loaded_timestamp DESC NULLS LAST, channel_name DESC NULLS LAST) = 1

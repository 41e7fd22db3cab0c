-- Latest landed version of each reseller.
SELECT * FROM reseller_snapshots
QUALIFY row_number() OVER (PARTITION BY reseller_id
                           ORDER BY loaded_timestamp DESC NULLS LAST, reseller_name DESC NULLS LAST,
                                    commission_pct DESC NULLS LAST) = 1

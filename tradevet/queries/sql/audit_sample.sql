SELECT trade_id, source_system, instrument_type, count(*) OVER stratum AS stratum_size,
    row_number() OVER (stratum ORDER BY sha256('audit-1:' || trade_id)) AS sample_rank
FROM (${trades}) WHERE trade_id IS NOT NULL
WINDOW stratum AS (PARTITION BY source_system, instrument_type)
QUALIFY sample_rank <= (stratum_size + 99) // 100

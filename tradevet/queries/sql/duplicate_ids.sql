SELECT trade_id, count(*) AS occurrence_count FROM (${duplicated_bookings}) GROUP BY ALL

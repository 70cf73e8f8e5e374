WITH checked AS (${checked_bookings}), counts AS (${suite_counts})
${suite_results}

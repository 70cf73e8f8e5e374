SELECT * FROM (${trades}) WHERE status = 'ACTIVE'

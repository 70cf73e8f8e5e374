SELECT * EXCLUDE (raw, bare, received_at) FROM (${latest}) WHERE instrument_type IN ${permitted}

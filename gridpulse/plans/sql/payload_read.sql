SELECT payload_id, received_ts, message FROM payloads

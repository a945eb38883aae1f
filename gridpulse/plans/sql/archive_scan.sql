SELECT event_ts, event_date, grid, source, station, d, frequency_hz, deviation_hz, dev_abs_hz,
       abs_deviation_mhz, phase_deg, dt, source_ts_raw, ingest_ts
FROM telemetry_archive

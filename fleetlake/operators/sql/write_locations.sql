-- GPS fixes with a fix quality above zero.
SELECT sample_id, vehicle_id, make_timestamp(timestamp_ms * 1000) AS fix_time, gps_rtk.lat AS lat, gps_rtk.lon AS lon, gps_rtk.heading AS heading, gps_rtk.fix AS fix
FROM sensor_samples WHERE sensor = 'gps_rtk' AND gps_rtk IS NOT NULL AND gps_rtk.fix > 0

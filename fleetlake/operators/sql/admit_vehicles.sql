-- Fleet rows whose id and certificate carry the required prefixes.
SELECT vehicle_id, did_cert FROM fleet WHERE starts_with(vehicle_id, 'VEH_') AND coalesce(starts_with(did_cert, 'DID_'), false)

SELECT accident_no, person_rows, vehicle_rows, dq_flags FROM flagged_crash

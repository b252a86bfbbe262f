SELECT request_id, if(slot = requested_at, slot, slot + INTERVAL 20 MINUTE) AS next_slot,
       strftime(next_slot, '%H:%M') AS slot_label
FROM (SELECT DISTINCT request_id, requested_at, time_bucket(INTERVAL 20 MINUTE, requested_at) AS slot
      FROM view_requests)

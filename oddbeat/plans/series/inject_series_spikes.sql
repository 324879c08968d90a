SELECT series_id, pos, measured_at, spike, value FROM spiked_points

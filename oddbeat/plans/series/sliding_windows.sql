SELECT series_id, pos, start_time, end_time, window_values FROM series_windows

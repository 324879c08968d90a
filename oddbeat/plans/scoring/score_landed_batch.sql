SELECT source_file, signal_1, signal_2, signal_3, epoch, prediction FROM landed_scored

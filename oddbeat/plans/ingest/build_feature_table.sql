SELECT reading_id, signal_1, signal_2, signal_3, epoch, anomaly, is_complete FROM labelled_features

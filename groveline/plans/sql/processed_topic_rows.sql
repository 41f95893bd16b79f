SELECT partition_no, msg_offset, row_idx, msg_key, vector AS normalized_features, y_true
FROM processed_samples

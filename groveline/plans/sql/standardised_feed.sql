SELECT row_id, vector AS normalized_features, y_true FROM scaled_feed

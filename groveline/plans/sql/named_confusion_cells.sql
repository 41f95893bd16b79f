SELECT y_true, y_pred,
    (SELECT class_name FROM cover_classes WHERE cover_type = y_true) AS true_name,
    (SELECT class_name FROM cover_classes WHERE cover_type = y_pred) AS pred_name,
    n_samples
FROM result_cells

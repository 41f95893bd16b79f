SELECT row_id, producer_id, y_true, y_pred,
    exp(scores[y_pred]) / list_sum([exp(score) FOR score IN scores]) AS probability
FROM scored_feed

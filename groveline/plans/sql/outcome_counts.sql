SELECT topic, status, count(*) AS n_messages, sum(n_deliveries)::BIGINT AS n_deliveries,
    sum(if(status = 'well_formed', len(labels), 0))::BIGINT AS n_samples
FROM judged_messages
GROUP BY ALL

SELECT n // 7 + 1 AS y_true, n % 7 + 1 AS y_pred FROM range(49) AS cells(n)

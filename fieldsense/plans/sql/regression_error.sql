-- Mean squared error and its root of the published estimate (erp) against prp.
SELECT count(*) AS n, avg((erp - prp) * (erp - prp)) AS mse, sqrt(avg((erp - prp) * (erp - prp))) AS rmse
FROM machine_perf WHERE prp IS NOT NULL AND erp IS NOT NULL

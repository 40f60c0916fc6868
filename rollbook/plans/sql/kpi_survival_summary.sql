SELECT sum(jhs_survival_rate_pct::DECIMAL(28, 4))::DOUBLE / count(jhs_survival_rate_pct) AS national_surv,
       max(jhs_survival_rate_pct) - min(jhs_survival_rate_pct) AS gap
FROM ($vw_dropout_proxy)
WHERE ay_start = 2023

SELECT sum(gpi::DECIMAL(28, 4))::DOUBLE / count(gpi) AS avg_gpi FROM ($kpi_jhs_parity)

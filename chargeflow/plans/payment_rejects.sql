WITH {decoded}
SELECT topic, "partition", "offset", reason, text AS raw FROM p_ev WHERE reason IS NOT NULL

WITH {decoded}
SELECT topic, "partition", "offset", reason, text AS raw FROM r_ev WHERE reason IS NOT NULL

WITH {decoded}
SELECT topic, "partition", "offset", text FROM r_txt

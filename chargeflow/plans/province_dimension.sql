WITH {decoded}
SELECT code, name FROM prov

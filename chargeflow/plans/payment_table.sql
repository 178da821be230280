WITH {decoded}
SELECT topic, "partition", "offset", openid, phone, amount, day, month, lat, log FROM pay

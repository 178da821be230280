WITH {decoded}
SELECT count(*)::BIGINT AS order_count, coalesce(sum(amount), 0)::DOUBLE AS total_amount,
       count(*) FILTER (WHERE coalesce(bussinessRst = '0000', false))::BIGINT AS success_count
FROM r_ev WHERE parse_ok AND kind = 'notification' AND amount IS NOT NULL

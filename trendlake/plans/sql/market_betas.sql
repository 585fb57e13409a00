SELECT quote, count(*) AS n_returns, if(min(market) < max(market), regr_slope(own, market), NULL) AS beta,
       if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM (SELECT *, avg(own) OVER (PARTITION BY timestamp) AS market FROM ${period_returns})
GROUP BY quote
HAVING count(*) >= 30

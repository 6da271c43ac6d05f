SELECT ts_envio::DATE AS send_day, sg_uf, count(*) AS events, count(*) FILTER (in_alfabetizado = 1) AS literate,
       count(*) FILTER (ts_chegada > ts_envio + INTERVAL 1 HOUR) AS late_events,
       max(epoch_us(ts_chegada) - epoch_us(ts_envio)) / 1e6 AS max_delay_seconds
FROM eventos
GROUP BY ALL

SELECT ds_sigla AS shopping, count(status) AS n_rows, count(*) FILTER (status = 'LOCADO') AS leased,
       count(*) FILTER (status = 'LOJA-VAGA') AS vacant, count(*) FILTER (status = 'LOJA-VAGA-SHELL') AS never_leased
FROM malls LEFT JOIN ${store_report} report ON report.shopping = ds_sigla
GROUP BY ds_sigla

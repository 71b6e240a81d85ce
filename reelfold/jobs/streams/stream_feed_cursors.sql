SELECT feed, max(modified) AS modified, first(id ORDER BY modified DESC, id DESC) AS id,
       max(seq) AS last_seq
FROM change_notices n WHERE feed IN ('film_work', 'genre', 'person') AND n.id IS NOT NULL
GROUP BY feed

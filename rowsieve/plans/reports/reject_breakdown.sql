SELECT reject_reason, count(*) AS cnt FROM reject_archive GROUP BY ALL ORDER BY cnt DESC, reject_reason

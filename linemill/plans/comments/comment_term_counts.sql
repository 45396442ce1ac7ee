SELECT line_id, ((term_hash % 20 + 20) % 20)::INTEGER AS bucket, count(*)::INTEGER AS tf
FROM {{hashed_lemmas}}
GROUP BY ALL

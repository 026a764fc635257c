"""Reference SQL (DuckDB dialect) for retrieval: brute-force cosine over every pair."""

from __future__ import annotations

_TERMS = r"list_transform(regexp_extract_all({col}, '[\p{{L}}\p{{N}}]+'), lambda t: lower(t))"

_SCORES = f"""
WITH dt AS (SELECT doc_id, unnest({_TERMS.format(col="body")}) AS term FROM knowledge_docs),
dc AS (SELECT doc_id, term, count(*) AS tf FROM dt GROUP BY doc_id, term),
dn AS (SELECT doc_id, sqrt(sum(tf * tf)) AS n FROM dc GROUP BY doc_id),
qt AS (SELECT prompt_id, unnest({_TERMS.format(col="question")}) AS term FROM chat_prompts),
qc AS (SELECT prompt_id, term, count(*) AS tf FROM qt GROUP BY prompt_id, term),
qn AS (SELECT prompt_id, sqrt(sum(tf * tf)) AS n FROM qc GROUP BY prompt_id),
dots AS (
  SELECT q.prompt_id, d.doc_id, sum(q.tf * d.tf) AS dot
  FROM qc q JOIN dc d USING (term) GROUP BY q.prompt_id, d.doc_id),
scores AS (
  SELECT p.prompt_id, k.doc_id, coalesce(dots.dot / (qn.n * dn.n), 0.0) AS score
  FROM chat_prompts p CROSS JOIN knowledge_docs k
  LEFT JOIN dots ON dots.prompt_id = p.prompt_id AND dots.doc_id = k.doc_id
  LEFT JOIN qn ON qn.prompt_id = p.prompt_id
  LEFT JOIN dn ON dn.doc_id = k.doc_id),
ranked AS (
  SELECT prompt_id, CAST(row_number() OVER (PARTITION BY prompt_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
  FROM scores)
"""

RETRIEVE_TOP_K_SQL = f"""
{_SCORES}
SELECT prompt_id, rank, doc_id, score FROM ranked WHERE rank <= 3
"""

GROUNDED_PROMPTS_SQL = f"""
{_SCORES},
top AS (SELECT r.prompt_id, r.rank, r.doc_id, k.body FROM ranked r JOIN knowledge_docs k USING (doc_id)
        WHERE r.rank <= 3),
ctx AS (SELECT prompt_id, list(doc_id ORDER BY rank) AS ids, list(body ORDER BY rank) AS bodies
        FROM top GROUP BY prompt_id)
SELECT p.prompt_id,
  coalesce(p.system_message, 'You answer questions using only the provided context. If it is not there, say so.')
    AS system_message,
  coalesce(ctx.ids, []::BIGINT[]) AS context_doc_ids,
  p.question,
  coalesce(p.system_message, 'You answer questions using only the provided context. If it is not there, say so.')
    || chr(10) || chr(10) || 'Context:' || chr(10)
    || array_to_string(coalesce(ctx.bodies, []::VARCHAR[]), chr(10) || chr(10) || '---' || chr(10) || chr(10))
    || chr(10) || chr(10) || 'Question: ' || p.question AS prompt
FROM chat_prompts p LEFT JOIN ctx USING (prompt_id)
"""

SEARCH_INDEX_SQL = f"""
WITH t AS (SELECT doc_id, unnest({_TERMS.format(col="body")}) AS term FROM knowledge_docs),
c AS (SELECT term, doc_id, count(*) AS occurrences FROM t GROUP BY term, doc_id),
w AS (
  SELECT term, doc_id, occurrences,
    occurrences / sqrt(CAST(sum(occurrences * occurrences) OVER (PARTITION BY doc_id) AS DOUBLE)) AS weight
  FROM c)
SELECT term, doc_id, occurrences, weight, count(*) OVER (PARTITION BY term) AS documents,
  max(weight) OVER (PARTITION BY term) AS max_weight
FROM w
"""

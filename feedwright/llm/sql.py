"""DuckDB queries for the parts of the corpus jobs expressible in plain SQL. They read a view named ``documents``."""

# Holdout predicate (fold 1 of 5), based on a bitwise CRC-32 of the decimal ID using zlib's reflected polynomial.
_HELD_OUT = """
xor(list_reduce(
    [4294967295::BIGINT] || flatten([[(ascii(digit)::BIGINT >> bit) & 1 FOR bit IN range(8)]
                                     FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)), 4294967295) % 5 = 1"""

UNIGRAM_BASE_SCORES = rf"""
WITH texts AS (
    SELECT doc_id, {_HELD_OUT} AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n"""

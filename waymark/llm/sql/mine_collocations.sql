WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS split(piece)
), occurrences AS (
    SELECT lang, n_words, unnest([
        array_to_string(words[i:i + n_words - 1], ' ') FOR i IN range(1, len(words) - n_words + 2)
    ]) AS phrase
    FROM pieces, range(1, 4) AS lengths(n_words)
), counts AS (
    SELECT lang, n_words, phrase, count(*) AS a FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, CAST(sum(a) AS BIGINT) AS n FROM counts WHERE n_words = 1 GROUP BY lang
), cuts AS (
    SELECT lang, phrase, a, k,
           array_to_string(split(phrase, ' ')[:k], ' ') AS head,
           array_to_string(split(phrase, ' ')[k + 1:], ' ') AS rest
    FROM counts, range(1, 3) AS places(k)
    WHERE a >= 10 AND k < n_words
), scored AS (
    SELECT c.lang, c.phrase, c.a, heads.a AS l, rests.a AS r,
           CAST(1000000::HUGEINT * c.a * c.a // (heads.a::HUGEINT * rests.a) AS BIGINT) AS score
    FROM cuts c
    JOIN counts heads ON heads.lang = c.lang AND heads.phrase = c.head
    JOIN counts rests ON rests.lang = c.lang AND rests.phrase = c.rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), nested AS (
    SELECT lang, unnest([head, rest]) AS phrase, a FROM cuts
)
SELECT s.lang,
       row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, s.a DESC, s.phrase) AS rank,
       s.phrase, s.a, l, r, n, score
FROM scored s
JOIN totals ON totals.lang = s.lang
ANTI JOIN nested ON nested.lang = s.lang AND nested.phrase = s.phrase AND 100 * nested.a >= 50 * s.a
QUALIFY rank <= 2000

-- The signed 32-bit MurmurHash3 (x86, seed 42) of each term in the enclosing statement's lemmas.
-- All arithmetic is modulo 4294967296, and (x << r) % 4294967296 + (x >> 32 - r) rotates left by r.
WITH blocks AS (
    SELECT term, strlen(term) AS n_bytes,
           list_transform(
               regexp_extract_all(hex(encode(term)) || '00000000', '.{8}'),
               lambda b: ('0x' || b[7:8] || b[5:6] || b[3:4] || b[1:2])::BIGINT::HUGEINT
                   * 3432918353 % 4294967296
           ) AS scaled,
           list_transform(
               scaled, lambda k: ((k << 15) % 4294967296 + (k >> 17)) * 461845907 % 4294967296
           ) AS mixed
    FROM (SELECT DISTINCT term FROM lemmas)
), folded AS (
    SELECT term, n_bytes, mixed[-1] AS tail,
           list_reduce(
               list_prepend(42::HUGEINT, mixed[1:n_bytes // 4]),
               lambda h, k: (((xor(h, k) << 13) % 4294967296 + (xor(h, k) >> 19)) * 5 + 3864292196)
                   % 4294967296
           ) AS body
    FROM blocks
), finished AS (
    SELECT term,
           xor(xor(body, tail), n_bytes) AS h1,
           xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2,
           xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3,
           xor(h3, h3 >> 16)::BIGINT AS unsigned
    FROM folded
)
SELECT term, unsigned - (unsigned >> 31) * 4294967296 AS term_hash
FROM finished

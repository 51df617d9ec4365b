-- The ten words nearest to each topic.
-- Uses: topic_cosines
SELECT
    topic, (row_number() OVER (PARTITION BY topic ORDER BY round(cosine, 12) DESC, word))::INT AS position, word,
    cosine AS similarity
FROM topic_cosines
WHERE word <> topic
QUALIFY position <= 10

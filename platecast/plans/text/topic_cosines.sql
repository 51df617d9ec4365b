-- The cosine of every pretrained word to every topic that has a vector.
SELECT topic.word AS topic, other.word, list_cosine_similarity(topic.vector::DOUBLE[], other.vector::DOUBLE[]) AS cosine
FROM (FROM word_vectors WHERE word IN (SELECT word FROM lexicon WHERE is_topic)) AS topic, word_vectors AS other

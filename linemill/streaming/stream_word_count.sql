SELECT word, n FROM {{sorted_word_count}}

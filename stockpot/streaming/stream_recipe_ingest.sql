SELECT * FROM csv_corpus

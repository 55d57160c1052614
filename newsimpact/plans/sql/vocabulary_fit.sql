-- The 5000-id word vocabulary of the parsed corpus.
WITH @news, @vocab
SELECT token, token_id, frequency FROM vocab

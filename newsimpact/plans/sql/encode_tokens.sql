-- Each corpus line's words as vocabulary ids in order; unknown words get 1.
WITH @news, @vocab
SELECT line_no, CAST(ids AS INTEGER[]) AS ids FROM encoded

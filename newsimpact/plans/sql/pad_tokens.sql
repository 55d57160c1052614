-- Id sequences fixed to length 100: cut at the end, zeros after.
WITH @news, @vocab
SELECT line_no, CAST(list_concat(ids[1:100], list_transform(range(greatest(100 - len(ids), 0)), lambda x: 0)) AS INTEGER[]) AS padded FROM encoded

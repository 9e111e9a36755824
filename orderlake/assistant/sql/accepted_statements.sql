-- The accepted replies, with their statement also in ASCII lower case.
SELECT *, translate(statement, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM ${guarded_replies}
WHERE verdict = 'accepted'

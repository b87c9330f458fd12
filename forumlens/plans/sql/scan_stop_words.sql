-- Words of the 'english' stop list, once each, plus the strings 1 to 10.
SELECT word FROM stop_words WHERE list = 'english'
UNION
SELECT CAST(i AS VARCHAR) FROM range(1, 11) t(i)

SELECT activity_name, sex, COUNT(*) AS readings, AVG(heart_rate) AS avg_heart_rate
FROM star
WHERE address_country IN ('Arvandia', 'Belmora', 'Calvessa', 'Doranth', 'Elbrecht', 'Fenmarch',
                          'Grelland', 'Hallvik', 'Istrona', 'Jorvale', 'Korsett')
GROUP BY activity_name, sex

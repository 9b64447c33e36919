-- Students by their number of answers.
SELECT bin_no, bin_label, (SELECT count(*) FROM ${student_stats} WHERE attempts BETWEEN low AND high) AS n_students
FROM (
    VALUES
        (1, '1-10', 1, 10), (2, '11-25', 11, 25), (3, '26-50', 26, 50), (4, '51-100', 51, 100),
        (5, '101-200', 101, 200), (6, '201-500', 201, 500), (7, '501-1000', 501, 1000), (8, '1000+', 1001, 1e18)
) bins(bin_no, bin_label, low, high)

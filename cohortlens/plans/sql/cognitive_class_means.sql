-- The class means of the four cognitive measures.
-- uses: feature_class_means
SELECT measure, high_mean, other_mean
FROM (SELECT unnest(['iq', 'gtq', 'faxtor', 'pauli']) AS measure) LEFT JOIN feature_class_means ON feature = measure

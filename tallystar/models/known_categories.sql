SELECT ProductID, if(CategoryName IS NULL, NULL, CategoryID) AS known_category
FROM products LEFT JOIN categories USING (CategoryID)

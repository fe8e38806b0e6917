SELECT OrderID, ProductID, UnitPrice, Quantity, Discount, CustomerID, OrderDate, Freight
FROM order_details JOIN order_headers USING (OrderID)

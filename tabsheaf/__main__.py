from tabsheaf.cli import main

main()
